"""Entry point for ``python -m scrollgauge`` and for spark-submit."""

from scrollgauge.cli import main

if __name__ == "__main__":
    main()
