"""The corpus reports on the command line: ``python -m fleetbell.llm REPORT --data-dir FOLDER``."""

from fleetbell.cli import main
from fleetbell.llm.queries import REPORTS

if __name__ == "__main__":
    main(jobs={report.__name__: report for report in REPORTS})
