"""CLI entry point. Run ``python -m millrace`` or pass this file to ``spark-submit``."""

from millrace.cli import main

if __name__ == "__main__":
    main()
