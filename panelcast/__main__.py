"""Entry point for running a job with ``python -m panelcast`` or ``spark-submit``."""

from panelcast.cli import main

if __name__ == "__main__":
    main()
