"""CLI entry point for ``python -m worthline`` and spark-submit."""

from worthline.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
