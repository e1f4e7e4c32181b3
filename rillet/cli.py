"""Command-line entry points for the streaming jobs.

Each job reads a folder (or file) of feed Parquet as a stream with the declared
schema, keeps its checkpoint and outputs under ``--work`` and prints its
results.  It stops once the available input is processed, or with ``--follow``
looks for new files at that interval until it is stopped.  Sizes, gaps, topics
and brokers are parameters.

    python -m rillet.cli word-count --source DIR --work DIR
    python -m rillet.cli count-window --source DIR --work DIR --size 5 --emit sum --follow "10 seconds"
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from importlib import import_module

from rillet.session import build_session
from rillet.streaming import jobs

#: Jobs whose options are the arguments of one function.
JOBS = {
    "word-count": (jobs.word_count_job, "running count of every word occurrence"),
    "word-updates": (jobs.word_count_update_stream, "new word totals per micro-batch"),
    "word-totals": (jobs.word_totals_merge, "keep a table of word totals up to date"),
    "trending-words": (jobs.trending_words_job, "words whose use rose most, per window"),
    "upper-case": (jobs.upper_case_job, "upper-case every line"),
    "checked-echo": (jobs.checked_echo_job, "echo integer lines, failing on a bad one"),
    "text-folder": (jobs.text_folder_job, "read a growing folder of text files into a table of lines"),
    "text-sink": (jobs.text_file_sink, "write every line to text files"),
    "relay": (jobs.kafka_relay_job, "relay lines to a topic and the console"),
    "fan-out": (jobs.fan_out_delivery, "deliver every line to all enabled targets"),
    "ingest": (jobs.ingest_job, "write the distinct records as a clean table"),
    "count-window": (jobs.count_window_job, "count windows over integer lines"),
    "count-window-apply": (jobs.count_window_apply_job, "a function of your own over every full count window"),
    "window-reduce": (jobs.window_reduce_job, "an associative function of your own over the windows of a settings table"),
    "window-sum": (jobs.window_sum_job, "tumbling or sliding sums over receive time"),
    "session-sum": (jobs.session_sum_job, "session sums over receive time"),
    "session-changes": (jobs.session_changes_job, "event-time sessions as a log of changes, right for late lines"),
    "running-sum": (jobs.pair_running_sum_job, "running total of every key"),
}


def load_function(name: str) -> Callable:
    """The function that ``module:name`` names; the module must be importable where the job is started."""
    module, _, attribute = name.partition(":")
    try:
        return getattr(import_module(module), attribute)
    except (ImportError, AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"no function {name!r}: {error}") from error


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="rillet", description=__doc__.splitlines()[0])
    p.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    sub = p.add_subparsers(dest="job", required=True)
    options = {}
    for name, (_, help_text) in JOBS.items():
        j = options[name] = sub.add_parser(name, help=help_text)
        j.add_argument("--source", required=True, help="folder or .parquet file of feed rows (text-folder: folder of text files)")
        j.add_argument("--work", dest="work_dir", required=True, help="folder for checkpoint, state and outputs")
        j.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
        j.add_argument("--follow", default=None, help='keep running and look for new files this often, say "10 seconds"')
    for name in ("word-count", "count-window", "count-window-apply", "window-reduce", "session-sum", "session-changes", "running-sum"):
        options[name].add_argument("--delay-us", type=int, default=None,
                                   help="how long a running job waits for records that arrive out of order")
    options["word-totals"].add_argument("--table", dest="table_dir", required=True)
    options["trending-words"].add_argument("--length-us", type=int, default=600_000_000)
    options["trending-words"].add_argument("--k", type=int, default=20)
    options["text-sink"].add_argument("--out", dest="out_dir", required=True)
    options["relay"].add_argument("--topic", required=True)
    options["relay"].add_argument("--brokers", default=None)
    options["fan-out"].add_argument("--targets", required=True, help="Parquet table of targets")
    options["count-window"].add_argument("--size", type=int, default=5)
    options["count-window"].add_argument("--emit", choices=sorted(jobs.COUNT_EMITS), default="sum")
    for name in ("count-window-apply", "window-reduce"):
        options[name].add_argument("--function", dest="fn", type=load_function, required=True, help="module:name of a function of columns")
    options["count-window-apply"].add_argument("--size", type=int, default=5)
    options["window-reduce"].add_argument("--settings", required=True, help="Parquet table of window settings")
    options["window-reduce"].add_argument("--feed", choices=["number_feed", "pair_feed"], default="number_feed", help="what the lines are")
    options["window-sum"].add_argument("--size-us", type=int, default=10_000_000)
    options["window-sum"].add_argument("--slide-us", type=int, default=None)
    options["window-sum"].add_argument("--keyed", action="store_true")
    options["session-sum"].add_argument("--gap-us", type=int, default=10_000_000)
    options["session-changes"].add_argument("--gap-us", type=int, default=10_000_000)
    options["session-changes"].add_argument("--interval-us", type=int, default=60_000_000)
    options["session-sum"].add_argument("--keyed", action="store_true")
    return p


def main(argv: list[str] | None = None) -> None:
    args = vars(_parser().parse_args(argv))
    spark = build_session(args.pop("master"))
    job, _ = JOBS[args.pop("job")]
    for table in {"targets", "settings"} & set(args):
        args[table] = spark.read.parquet(args[table])
    job(spark, **args)


if __name__ == "__main__":
    main()
