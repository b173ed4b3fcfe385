"""Models trained on posts. Predictive models are evaluated on held-out data."""
