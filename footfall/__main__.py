"""Run with ``python -m footfall`` or ``spark-submit footfall/__main__.py``."""

from footfall.cli import main

if __name__ == "__main__":
    main()
