"""Entry point for ``python -m promptframe`` and for ``spark-submit``."""

from promptframe.cli import main

if __name__ == "__main__":
    main()
