"""Entry point for ``python -m filingtime`` and spark-submit."""

from filingtime.cli import main

if __name__ == "__main__":
    main()
