"""Ad analytics: scale, hold or cut verdicts based on each ad's cost per attended visit."""
