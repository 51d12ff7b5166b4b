"""Entry point for ``python -m clinicrelay`` and for ``spark-submit``."""

from clinicrelay.cli import main

if __name__ == "__main__":
    main()
