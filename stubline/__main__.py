"""Entry point for ``python -m stubline`` and ``spark-submit``."""

from stubline.cli import main

if __name__ == "__main__":
    main()
