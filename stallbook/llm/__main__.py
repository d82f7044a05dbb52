"""Entry point for `python -m stallbook.llm` and `spark-submit`."""

from stallbook.llm.cli import main

if __name__ == "__main__":
    main()
