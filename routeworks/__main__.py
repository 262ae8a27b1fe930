import sys

from routeworks.cli import main

sys.exit(main())
