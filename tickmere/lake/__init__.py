"""The data lake: directory layout, raw tables, the update job and the serving views."""
