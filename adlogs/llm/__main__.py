"""Entry point for ``python -m adlogs.llm``."""

from adlogs.llm.cli import main

if __name__ == "__main__":
    main()
