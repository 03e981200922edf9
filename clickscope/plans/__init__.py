"""Jobs composed from operators, each reading the shop tables from a folder."""
