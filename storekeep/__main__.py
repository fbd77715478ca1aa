"""Entry point for ``python -m storekeep`` and for ``spark-submit``."""

from storekeep.cli import main

if __name__ == "__main__":
    main()
