"""Entry point for ``python -m custlens`` and ``spark-submit``."""

from custlens.cli import main

if __name__ == "__main__":
    main()
