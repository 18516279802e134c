"""Entry point for `python -m cliptally` and for `spark-submit`."""

from cliptally.cli import main

if __name__ == "__main__":
    main()
