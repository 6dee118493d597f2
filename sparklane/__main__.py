"""Entry point for `python -m sparklane` and spark-submit."""

from sparklane.cli import main

if __name__ == "__main__":
    main()
