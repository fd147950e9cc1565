"""Entry point for ``python -m revisit`` and ``spark-submit``."""

from revisit.cli import main

if __name__ == "__main__":
    main()
