"""DataFrame-to-DataFrame operators over the landed feeds and the weekly panel."""
