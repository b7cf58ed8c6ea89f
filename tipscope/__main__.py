"""Run the tipping jobs from the command line.

    spark-submit --py-files tipscope.zip tipscope/__main__.py <deploymentMode> <job> <dataset folder> [output folder]

or ``python -m tipscope <deploymentMode> <job> <dataset folder> [output folder]`` with PySpark installed. Job ``1`` writes the top 20 zones by
trip-weighted mean tip percentage, ``2`` the top 20 by the mean of hourly means, ``3`` both;
the rows written are also printed. The deployment mode only names the output subfolder.
Session settings (master, ``spark.checkpoint.dir``, ...) come from ``spark-submit``.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from tipscope.plans.jobs import run_job
from tipscope.sources.layout import TripDataset


def main(argv: list[str]) -> int:
    if len(argv) < 3:
        print(__doc__.strip(), file=sys.stderr)
        return 2
    mode, job, folder = argv[0], argv[1], argv[2]
    output = argv[3] if len(argv) > 3 else None
    spark = SparkSession.builder.appName("tipscope").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    try:
        result = run_job(spark, [mode, job], TripDataset.in_folder(folder), output)
        result.show(40, truncate=False)
        return 0 if job in ("1", "2", "3") else 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
