"""Entry point for ``python -m regilink`` and ``spark-submit``."""

from regilink.cli import main

if __name__ == "__main__":
    main()
