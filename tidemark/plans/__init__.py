"""Named jobs: read the service tables from a data folder and run one operator chain."""
