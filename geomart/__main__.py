"""Entry point for ``python -m geomart`` and ``spark-submit``."""

from geomart.cli import main

if __name__ == "__main__":
    main()
