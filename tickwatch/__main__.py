"""Run one job over a data folder, or the folders it names, and print its result.

python -m tickwatch plans.detection.detect_alerts_batch DATA_DIR [ROWS]
python -m tickwatch plans.loading.incremental_load LANDING WAREHOUSE [ROWS]
"""

from __future__ import annotations

import sys
from pkgutil import resolve_name

from tickwatch.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) < 2:
        print("usage: python -m tickwatch MODULE.JOB FOLDER... [ROWS]")
        return 2
    job = resolve_name(f"tickwatch.{argv[0]}")
    spark = build_session(f"tickwatch-{job.__name__}")
    *folders, last = argv[1:]
    rows = int(last) if folders and last.isdigit() else 20
    job(spark, *folders, *([] if folders and last.isdigit() else [last])).show(rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
