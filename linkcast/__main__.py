"""Entry point for ``python -m linkcast`` and ``spark-submit``."""

from linkcast.cli import main

if __name__ == "__main__":
    main()
