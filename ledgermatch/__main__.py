"""CLI entry point for `python -m ledgermatch` and spark-submit."""

from ledgermatch.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
