"""DataFrame operators: unnesting the feeds, joining rates to products,
numbering rows and stamping audit columns."""
