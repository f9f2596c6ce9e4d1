import sys

from reshelve.cli import main

sys.exit(main())
