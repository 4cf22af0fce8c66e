import sys

from docferry.cli import main

sys.exit(main())
