import sys

from plateflow.cli import main

sys.exit(main())
