"""Command line: ``python -m crawlnote LEFT [JOIN ...] ACTION [ARG ...] [--output DIR]``.

Config files (``.yaml``, ``.yml`` or ``.json``) come first: the first is the
left table, the last is the action, and any between are joins applied in
order.  Remaining words are the action's arguments; each gives one result,
written as ``DIR/<name>.csv`` (default ``DIR`` is the current folder).
Relative table paths resolve against the folder of the config naming them.
"""

from __future__ import annotations

import argparse
import os
import sys

from crawlnote.plans.annotate import run_annotate
from crawlnote.session import RECOMMENDED_CONF

_CONFIG = (".yaml", ".yml", ".json")


def split_arguments(words: list[str]) -> tuple[list[str], list[str]]:
    """Leading config files and the arguments after them."""
    n = 0
    while n < len(words) and words[n].lower().endswith(_CONFIG):
        n += 1
    return list(words[:n]), list(words[n:])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crawlnote", description=__doc__.split("\n\n")[0])
    parser.add_argument("words", nargs="+", help="LEFT [JOIN ...] ACTION [ARG ...]")
    parser.add_argument("--output", default=".", help="folder for the CSV results")
    parser.add_argument("--base-dir", default=None, help="folder that relative table paths resolve against")
    ns = parser.parse_args(argv)
    configs, args = split_arguments(ns.words)
    if len(configs) < 2:
        parser.error("give a left config and an action config")
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName("crawlnote")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    results = run_annotate(spark, configs[0], configs[1:-1], configs[-1], args, output=ns.output,
                           base_dir=ns.base_dir)
    for name in results:
        print(os.path.join(ns.output, f"{name}.csv"), file=sys.stderr)
    return 0


if __name__ == "__main__":
    sys.exit(main())
