"""DataFrame -> DataFrame operators: cleansing, flows, windows, partials,
index maintenance, ordered scans and quality monitors."""
