"""CLI entry point, also used as the application file for spark-submit."""

from cohortloom.cli import main

if __name__ == "__main__":
    main()
