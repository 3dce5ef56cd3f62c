"""Pipeline orchestration: table dependencies, materialisation and job definitions."""
