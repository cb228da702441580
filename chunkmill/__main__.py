"""``python -m chunkmill [NAME=value ...]``: run an ingest or upload configured by CLI args and the environment."""

from __future__ import annotations

import argparse
import logging
import os

from pyspark.sql import SparkSession

from chunkmill.plans.settings import Settings, run


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="chunkmill", description="Load documents into a search index."
    )
    parser.add_argument(
        "settings", nargs="*", metavar="NAME=value", help="overrides the environment"
    )
    overrides = parser.parse_args(argv).settings
    if malformed := [setting for setting in overrides if "=" not in setting]:
        parser.error(f"settings are written NAME=value, unlike {malformed[0]!r}")
    try:
        settings = Settings.from_text(
            os.environ | dict(setting.split("=", 1) for setting in overrides)
        )
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chunkmill").setLevel(logging.INFO)
    run(SparkSession.builder.appName("chunkmill").getOrCreate(), settings)


if __name__ == "__main__":
    main()
