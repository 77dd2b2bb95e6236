"""Business jobs. Each module holds DataFrame transforms plus ``run_*`` entry points
that read the landed tables from a folder and return a result DataFrame."""
