SELECT * FROM provider_extract WHERE source = 'deezer'
