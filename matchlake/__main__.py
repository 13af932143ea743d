"""Entry point for ``python -m matchlake``; can also be passed to spark-submit."""

from matchlake.cli import main

if __name__ == "__main__":
    main()
