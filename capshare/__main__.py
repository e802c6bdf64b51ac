"""CLI entry point for ``python -m capshare`` and ``spark-submit``."""

from capshare.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
