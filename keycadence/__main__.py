"""CLI entry point for `python -m keycadence` and `spark-submit`."""

from keycadence.cli import main

if __name__ == "__main__":
    main()
