"""Entry point for ``python -m tallymill JOB DATA_DIR``."""

from tallymill.cli import main

if __name__ == "__main__":
    main()
