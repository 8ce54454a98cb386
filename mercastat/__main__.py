"""Entry point for ``python -m mercastat`` and ``spark-submit``."""

from mercastat.cli import main

if __name__ == "__main__":
    main()
