"""Command line: ``python -m tablescrub list`` or ``python -m tablescrub run JOB DATA_DIR [OUT]``.

``run`` executes one job on the tables in ``DATA_DIR`` and prints its first rows,
or writes the full result as Parquet to ``OUT``.
"""

from __future__ import annotations

import sys

from tablescrub.jobs.catalog import jobs


def main(argv: list[str]) -> int:
    if not argv or argv[0] not in ("list", "run"):
        print(__doc__)
        return 2
    if argv[0] == "list":
        for name, fn in jobs().items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if len(argv) < 3:
        print(__doc__)
        return 2
    from tablescrub.session import build_session
    spark = build_session()
    df = jobs()[argv[1]](spark, argv[2])
    if len(argv) > 3:
        df.write.parquet(argv[3])
    else:
        df.show(20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
