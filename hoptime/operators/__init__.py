"""Lazy DataFrame-to-DataFrame operators. None of them triggers a job."""
