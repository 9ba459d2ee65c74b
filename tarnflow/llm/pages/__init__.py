"""Extract the main content of web pages using per-host wrapper induction."""
