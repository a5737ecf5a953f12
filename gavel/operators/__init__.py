"""DataFrame-to-DataFrame steps; each module's docstring states its rules and costs."""
