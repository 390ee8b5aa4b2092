"""CLI entry point for `python -m plumecast` and `spark-submit`."""

from plumecast.cli import main

if __name__ == "__main__":
    main()
