'^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$'
