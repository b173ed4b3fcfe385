"""Command-line interface: ``python -m postlake --help``.

Each job is a function whose docstring is its help text. Its parameters after ``spark`` map to the
CLI arguments defined in ``_ARGUMENTS``.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from postlake.operators.cleaning import to_export_schema
from postlake.operators.quality import DuplicateKeysError
from postlake.operators.report import render_markdown_table
from postlake.operators.sampling import DEFAULT_SEED, DEFAULT_SIZE
from postlake.plans import (
    analysis,
    compaction,
    erasure,
    loading,
    merging,
    publishing,
    sampling,
)
from postlake.plans.evaluation import EVALUATIONS
from postlake.plans.reconciliation import diff_posts
from postlake.plans.table_queries import run_statement
from postlake.plans.word_count import count_words_in_files
from postlake.plans.year_counts import BlogYearCounts
from postlake.queries import named_queries
from postlake.scratch import settle
from postlake.sources import json_lines
from postlake.sources.datasets import read_dataset
from postlake.sources.post_table import DEFAULT_NAME, PostTable
from postlake.sources.text_files import read_numbered_lines
from postlake.streaming.activity import HourlyActivity
from postlake.streaming.base import (
    Schedule,
    await_all,
    read_feed_stream,
    read_line_stream,
)
from postlake.streaming.counts import RunningPostCounts, RunningWordCounts
from postlake.streaming.like_share import RunningLikeShare
from postlake.streaming.tables import PostIngest, start_merge_stream

log = logging.getLogger(__name__)


class TableMismatchError(Exception):
    """Raised when the table's posts do not exactly match the export it is reconciled against."""


def analyse(spark: SparkSession, export: str, report: str, table: PostTable) -> None:
    """Validate an export, load it into the table and write a Markdown report."""
    analysis.analyse_export(spark, export, report, table)


def trial(
    spark: SparkSession, export: str, sample: str, report: str, size: int, seed: int
) -> None:
    """Analyse a small sample of an export, creating the sample if its directory is missing."""
    analysis.analyse_sample(spark, export, sample, report, size=size, seed=seed)


def draw_sample(
    spark: SparkSession, export: str, sample: str, size: int, seed: int
) -> None:
    """Write a reproducible random sample of an export to a new directory."""
    sampling.write_random_sample(spark, export, sample, size, seed)


def words(spark: SparkSession, text: str, threshold: int) -> DataFrame:
    """Count the words in text files, most frequent first."""
    return count_words_in_files(spark, text, threshold)


def schema(spark: SparkSession, export: str) -> DataFrame:
    """List the fields of an export with their inferred types."""
    return json_lines.infer_fields(spark, export).orderBy("field")


def load(spark: SparkSession, export: str, table: PostTable) -> None:
    """Load an export into the table, or resume an interrupted load."""
    loading.load_export(export, table)


def salvage(
    spark: SparkSession, export: str, quarantine: str, table: PostTable
) -> DataFrame:
    """Load the valid lines of a corrupt export and quarantine the rest."""
    lines = read_numbered_lines(spark, export, json_lines.LINE_END)
    line_outcomes = loading.load_raw_lines(lines, table, quarantine)
    return line_outcomes.groupBy("outcome").count().orderBy("outcome")


def verify(spark: SparkSession, export: str, table: PostTable) -> None:
    """Reconcile the table against an export and fail on any difference."""
    differences = settle(diff_posts(json_lines.read_posts(spark, export), table.open()))
    if count := differences.count():
        examples = "\n".join(render_markdown_table(differences))
        raise TableMismatchError(
            f"{table.name} differs in {count} posts, such as:\n{examples}"
        )
    log.info("%s holds exactly the posts of %s.", table.name, export)


def load_batches(
    spark: SparkSession, feed: str, refusals: str, table: PostTable
) -> DataFrame:
    """Append the feed batch by batch, rejecting any batch with duplicate post keys."""
    return loading.load_batches(spark.read.parquet(feed), table, refusals)


def append(spark: SparkSession, feed: str, table: PostTable) -> None:
    """Append posts from the feed that are not already in the table."""
    loading.append_new_posts(spark.read.parquet(feed), table)


def merge(spark: SparkSession, feed: str, table: PostTable) -> None:
    """Merge the latest version of each post in the feed into the table."""
    rewritten, appended = merging.merge_deliveries(spark.read.parquet(feed), table)
    log.info("Rewrote %d partitions and appended to %d.", len(rewritten), len(appended))


def compact(spark: SparkSession, table: PostTable) -> None:
    """Compact fragmented partitions and print the directories the table no longer references."""
    compaction.compact(table)
    for directory in table.superseded_folders():
        print(directory)


def erase(spark: SparkSession, users: str, table: PostTable) -> None:
    """Erase users from the table and print the directories to delete to complete the erasure."""
    user_ids = spark.read.schema("user_id bigint").csv(users, mode="FAILFAST")
    for directory in erasure.erase_users(table, user_ids):
        print(directory)


def publish(spark: SparkSession, publication: str, table: PostTable) -> None:
    """Sync the table to plain directories for other engines and print stale paths to delete."""
    for path in publishing.publish(table, publication):
        print(path)


def export_table(spark: SparkSession, target: str, table: PostTable) -> None:
    """Write the table to a new directory as gzipped JSON Lines."""
    loading.export_table(table.open(), target)


def snapshot(spark: SparkSession, target: str, table: PostTable) -> None:
    """Write the table's posts as a Parquet dataset for the named queries."""
    to_export_schema(table.open().read()).write.parquet(target)


def convert(spark: SparkSession, export: str, target: str) -> None:
    """Write an export's posts as a Parquet dataset for the named queries."""
    json_lines.read_posts(spark, export).write.parquet(target)


def report_on_table(spark: SparkSession, report: str, table: PostTable) -> None:
    """Write a Markdown summary of the table's current contents."""
    analysis.report_on_table(table, report)


def sql(spark: SparkSession, statement: str, table: PostTable) -> DataFrame:
    """Run an SQL query on the table."""
    return run_statement(table, statement)


def year_counts(spark: SparkSession, export: str, feed: str, state: str) -> DataFrame:
    """Refresh the stored post counts per blog and year from the feed and return yearly means."""
    counts = BlogYearCounts(json_lines.read_posts(spark, export), state)
    counts.refresh(spark.read.parquet(feed))
    return counts.per_year().orderBy("year")


def stream_ingest(
    spark: SparkSession, inbox: str, state: str, schedule: Schedule
) -> None:
    """Ingest incoming JSON Lines files into STATE/posts, writing each line exactly once."""
    lines = read_line_stream(spark, inbox, json_lines.LINE_END)
    await_all(PostIngest(spark, state).start(lines, schedule))


def stream_merge(
    spark: SparkSession, inbox: str, state: str, table: PostTable, schedule: Schedule
) -> None:
    """Merge incoming feed files into the table."""
    start_merge_stream(
        read_feed_stream(spark, inbox), table, state, schedule
    ).awaitTermination()


def stream_words(
    spark: SparkSession, inbox: str, state: str, threshold: int, schedule: Schedule
) -> DataFrame:
    """Maintain running word counts over incoming text files."""
    counts = RunningWordCounts(spark, state)
    counts.start(read_line_stream(spark, inbox), schedule).awaitTermination()
    return counts.read(threshold).orderBy("n", "word", ascending=[False, True])


def stream_hours(
    spark: SparkSession, inbox: str, state: str, schedule: Schedule
) -> DataFrame:
    """Count incoming feed rows per hour and language, along with late-arriving rows."""
    activity = HourlyActivity(spark, state)
    activity.start(read_feed_stream(spark, inbox), schedule).awaitTermination()
    return activity.read()


def stream_posts(
    spark: SparkSession, inbox: str, state: str, schedule: Schedule
) -> DataFrame:
    """Count distinct and duplicate posts per blog in incoming feed files."""
    counts = RunningPostCounts(spark, state)
    counts.start(read_feed_stream(spark, inbox), schedule).awaitTermination()
    return counts.read()


def stream_likes(
    spark: SparkSession, export: str, inbox: str, state: str, schedule: Schedule
) -> DataFrame:
    """Track the share of likes from non-authors over an initial export and incoming feed files."""
    like_share = RunningLikeShare(json_lines.read_posts(spark, export), state)
    like_share.start(read_feed_stream(spark, inbox), schedule).awaitTermination()
    return like_share.read()


def evaluate(spark: SparkSession, data_dir: str, model: str, report: str) -> DataFrame:
    """Fit a model on a Parquet dataset of posts and report its performance on held-out rows."""
    return EVALUATIONS[model](read_dataset(spark, data_dir, "posts"), report)


def query(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Run a named query against a directory of Parquet datasets."""
    return named_queries()[name](spark, data_dir)


JOBS: dict[str, Callable[..., DataFrame | None]] = {
    "analyse": analyse,
    "trial": trial,
    "sample": draw_sample,
    "words": words,
    "schema": schema,
    "load": load,
    "salvage": salvage,
    "verify": verify,
    "load-batches": load_batches,
    "append": append,
    "merge": merge,
    "compact": compact,
    "erase": erase,
    "publish": publish,
    "export": export_table,
    "snapshot": snapshot,
    "convert": convert,
    "report": report_on_table,
    "sql": sql,
    "year-counts": year_counts,
    "stream-ingest": stream_ingest,
    "stream-merge": stream_merge,
    "stream-words": stream_words,
    "stream-hours": stream_hours,
    "stream-posts": stream_posts,
    "stream-likes": stream_likes,
    "evaluate": evaluate,
    "query": query,
}

# Maps each job parameter to its argparse arguments. "return" applies to jobs that return a result.
_ARGUMENTS: dict[str, dict[str, dict]] = {
    "export": {
        "export": {"help": "plain or gzipped JSON lines, as a file or a folder"}
    },
    "feed": {"feed": {"help": "Parquet files of the feed"}},
    "text": {"text": {"help": "plain or gzipped text, as a file or a folder"}},
    "data_dir": {
        "data_dir": {"help": "the folder of posts.parquet and the other datasets"}
    },
    "inbox": {"inbox": {"help": "the folder in which files arrive"}},
    "state": {
        "state": {"help": "the folder in which the job keeps its progress and results"}
    },
    "report": {"report": {"help": "the Markdown file to write"}},
    "sample": {"sample": {"help": "the folder of the sample"}},
    "target": {"target": {"help": "a new folder"}},
    "publication": {
        "publication": {"help": "a new folder, or that of an earlier publication"}
    },
    "users": {"users": {"help": "text files with one user id per line"}},
    "model": {"model": {"choices": list(EVALUATIONS)}},
    "quarantine": {"quarantine": {"help": "a new folder for the rejected lines"}},
    "refusals": {"refusals": {"help": "a new folder for the keys that repeat"}},
    "statement": {
        "statement": {"help": "SQL that names the table, with or without its database"}
    },
    "name": {
        "name": {
            "choices": sorted(named_queries()),
            "metavar": "name",
            "help": "%(choices)s",
        },
    },
    "threshold": {
        "threshold": {"type": int, "help": "how often a word must occur to be listed"}
    },
    "size": {
        "--size": {"type": int, "default": DEFAULT_SIZE, "help": "default: %(default)s"}
    },
    "seed": {
        "--seed": {"type": int, "default": DEFAULT_SEED, "help": "default: %(default)s"}
    },
    "table": {
        "--table": {
            "default": DEFAULT_NAME,
            "help": "database.table; default: %(default)s",
        },
        "--location": {
            "help": "the table's folder; default: its place in the warehouse"
        },
    },
    "schedule": {
        "--interval": {
            "help": "such as '1 minute'; default: take what has arrived, then stop"
        },
        "--state-partitions": {
            "type": int,
            "help": "fixed at the first start; default: the cores",
        },
    },
    "return": {
        "--output": {"help": "a new folder for the whole result, as Parquet"},
        "--show": {
            "type": int,
            "default": 50,
            "help": "rows to print otherwise; default: 50",
        },
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code, which is 1 if its input fails validation.

    Master, memory and catalog settings come from the Spark configuration.
    """
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("postlake").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"postlake {args.job}").getOrCreate()
    spark.sparkContext.setLogLevel(args.spark_log_level)
    job = JOBS[args.job]
    try:
        result = job(
            spark, *(_resolve_argument(name, spark, args) for name in _parameters(job))
        )
    except DuplicateKeysError as exc:
        log.error("Nothing was loaded: %s", exc)
        return 1
    except (TableMismatchError, FileExistsError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        _write_or_show(result, args.output, args.show)
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "postlake", description="Load and analyse blog post exports."
    )
    parser.add_argument(
        "--spark-log-level", default="ERROR", help="default: %(default)s"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        has_result = inspect.signature(job).return_annotation is DataFrame
        for parameter in _parameters(job) + ["return"] * has_result:
            for flag, kwargs in _ARGUMENTS[parameter].items():
                subparser.add_argument(flag, **kwargs)
    return parser


def _parameters(job: Callable) -> list[str]:
    return list(inspect.signature(job).parameters)[1:]


def _resolve_argument(
    parameter: str, spark: SparkSession, args: argparse.Namespace
) -> object:
    if parameter == "table":
        return PostTable(spark, args.table, args.location)
    if parameter == "schedule":
        return Schedule(args.interval, args.state_partitions)
    return getattr(args, parameter)


def _write_or_show(df: DataFrame, output_path: str | None, max_rows: int) -> None:
    if output_path:
        df.write.parquet(output_path)
        return
    header, separator, *rows = render_markdown_table(df, max_rows + 1)
    print(header, separator, *rows[:max_rows], sep="\n")
    if len(rows) > max_rows:
        log.warning(
            "Only the first %d rows are shown; --output stores all of them.", max_rows
        )
