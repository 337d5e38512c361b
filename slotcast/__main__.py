"""Entry point for ``python -m slotcast`` and ``spark-submit``."""

from slotcast.cli import main

if __name__ == "__main__":
    main()
