"""Entry point for ``python -m pipewatch`` and for ``spark-submit``."""

from pipewatch.cli import main

if __name__ == "__main__":
    main()
