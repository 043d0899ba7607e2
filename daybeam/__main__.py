"""Entry point for `python -m daybeam` and for `spark-submit`."""

from daybeam.cli import main

if __name__ == "__main__":
    main()
