"""Entry point for ``python -m commentlab`` and ``spark-submit``."""

from commentlab.cli import main

if __name__ == "__main__":
    main()
