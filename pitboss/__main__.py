"""`python -m pitboss JOB BASE_DIR [OUTPUT]`: run one job."""

import sys

from pitboss.cli import main

sys.exit(main())
