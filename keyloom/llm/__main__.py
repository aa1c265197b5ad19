"""Run a corpus command: ``python -m keyloom.llm --help``."""

from keyloom.llm.cli import main

if __name__ == "__main__":
    main()
