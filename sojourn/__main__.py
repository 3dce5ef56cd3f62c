"""Entry point for ``python -m sojourn`` and for ``spark-submit``."""

from sojourn.cli import main

if __name__ == "__main__":
    main()
