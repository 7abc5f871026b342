"""Entry point for ``python -m meterflow`` and ``spark-submit``."""

from meterflow.cli import main

if __name__ == "__main__":
    main()
