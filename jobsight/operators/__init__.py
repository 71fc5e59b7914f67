"""DataFrame -> DataFrame operators of the posting pipeline and its reports."""
