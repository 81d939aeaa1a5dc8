import sys

from fieldledger.cli import main

sys.exit(main())
