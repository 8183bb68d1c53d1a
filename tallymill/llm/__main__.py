"""``python -m tallymill.llm``: run a corpus job from the command line."""

from tallymill.cli import main
from tallymill.llm import queries

if __name__ == "__main__":
    main(jobs={name: getattr(queries, name) for name in queries.__all__})
