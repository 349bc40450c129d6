"""Entry point for ``python -m shelfline`` and ``spark-submit shelfline/__main__.py``."""

from shelfline.cli import main

if __name__ == "__main__":
    main()
