"""CLI entry point for ``python -m fleetbell`` and ``spark-submit``."""

from fleetbell.cli import main

if __name__ == "__main__":
    main()
