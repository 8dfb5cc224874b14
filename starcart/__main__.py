"""Entry point for ``python -m starcart`` and for ``spark-submit``."""

from starcart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
