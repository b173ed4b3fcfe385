"""Graph algorithms over users and blogs connected by likes and shared authors.

Iterative algorithms checkpoint each iteration to shared storage, so losing an executor requires
recomputing at most one iteration.
"""
