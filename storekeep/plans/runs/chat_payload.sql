-- The webhook body for the enclosing query's message.
SELECT to_json({msgtype: 'text', text: {content: message}, "at": {atMobiles: [], isAtAll: false}})::VARCHAR
