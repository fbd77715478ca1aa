"""Word lists for detecting personal names and filtering out false positives."""

# Common given names by gender, excluding those that are also ordinary words.
GIVEN_NAMES = {
    "female": """
        Aisha Alice Amanda Amelie Amy Ana Angela Anna Anne Ashley Barbara Camille Carmen Catherine Chloé Christine
        Claire Deborah Elena Elizabeth Emily Emma Fatima Giulia Hannah Helen Isabel Jane Jennifer Jessica Julia Karen
        Katharina Kimberly Laura Linda Lisa Lucía Margaret Maria María Marie Mary Melissa Michelle Monika Nancy Nicole
        Olga Olivia Patricia Priya Rachel Rebecca Sabine Sandra Sarah Sofía Sophie Stephanie Susan Ursula
        Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия""",
    "male": """
        Ahmed Alejandro Alexander Ali Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel
        David Diego Edward Eric François George Giuseppe Hans Henry Hiroshi Ivan Jacob Jacques James Jason Javier
        Jeffrey John Jonathan José Joseph Joshua Juan Jürgen Kenneth Kevin Klaus Louis Luis Manuel Marco Matthew
        Michael Miguel Mohammed Muhammad Nicholas Pablo Patrick Paul Peter Pierre Rahul Richard Robert Ryan Samuel
        Scott Stefan Stephen Steven Thomas Timothy William Wolfgang
        Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Пётр Сергей""",
}

# Common surnames that are not ordinary words, and surname suffixes in several languages.
SURNAMES = """
    Adams Ali Allen Bianchi Campbell Chen Clark Cohen Davies Davis Díaz Dubois Dupont Edwards Evans Ferrari Garcia
    García Gupta Harris Hassan Huang Hughes Jones Kaur Kelly Khan Kim Kumar Lee Lewis Li Liu Lopez López Martin Meyer
    Miller Mitchell Moore Morris Müller Murphy Nguyen Nguyễn Novak Nowak Okafor Oliveira Patel Perez Pérez Phillips
    Roberts Rossi Santos Sato Schmidt Sharma Silva Singh Smith Stewart Suzuki Tanaka Taylor Tran Wagner Wang Williams
    Wilson Wright Wu Yang Yılmaz Zhang Zhao"""
SURNAME_ENDINGS = """
    ález ánchez ández anov dottir dóttir enko erson escu ewicz hnson íguez ínez kson oğlu opoulos ová ović ovich owska
    owski pson ström sson tson wicz вич вна ев ева енко ёв ов ова"""

# Honorifics by implied gender. Han honorifics follow the name.
TITLES = {
    "female": "Mrs Ms Miss Frau Mme Madame Mlle Sra Srta Señora госпожа",
    "male": "Mr Sir Herr Herrn Monsieur Sr Señor господин",
    "unknown": "Dr Prof Professor Mx",
}
HAN_TITLES = {"女士": "female", "小姐": "female", "先生": "male"}
HAN_SURNAMES = (
    "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗高郑梁谢宋唐许韩冯邓曹彭曾肖田董袁潘蒋蔡杜"
)

# Particles that precede a surname. These are left unchanged.
PARTICLES = "al|bin|da|de la|de|del|di|dos|du|van den|van der|van|von"

# Self-introduction phrases.
INTRODUCTIONS = "my name is|mein name ist|ich heiße|je m'appelle|me llamo|меня зовут"
# Other cues that mark the next two or three capitalised words as a personal name: greetings, roles and form labels.
WORDS_BEFORE = """
    ask attn author bonjour brother cc ceo cher chère coach colleague contact daughter dear director estimada estimado
    father friend hallo hello hi hola husband judge liebe lieber mayor met minister mother name named officer patient
    president regards senator signed sincerely sister son spokesperson thanks wife"""
PHRASES_BEFORE = "(?:directed|edited|founded|photo|posted|reviewed|signed|written) by|(?:spoke|talked) (?:to|with)"
# Cues that follow a personal name and rarely anything else.
PHRASES_AFTER = (
    "a dit|aged|asked|died|dijo|escribió|explained|jr|married|phd|replied|said|sagte|says|schrieb|smiled|told|was born"
    "|who|writes|wrote|написала?|сказала?"
)

# Words that are capitalised at the start of a sentence or in a heading but are not part of a name.
STOPWORDS = """
    a about after all also and are as at be because before but by call can for from had has have he her here his how
    however if in is it its last meanwhile my next no not now of on once or our please see she since so some that the
    their then there these they this those to today was we were what when where which while who why with yes yesterday
    you your monday tuesday wednesday thursday friday saturday sunday january february july september october november
    december aber das der die ein eine er es ich im mit sie und wir ce dans elle et il je la le les nous un une el en
    los las por que una вчера и как на но он она это"""
# Trailing and leading words that mark a capitalised sequence as an organisation, place or other non-person entity.
NON_PERSON_WORDS = """
    academy act agency airlines airport association avenue award bank bay board bridge center centre church city club
    college committee company corp corporation council county court customer department foundation gmbh government
    group hospital hotel house inc institute island journal kingdom library license llc ltd ministry museum nations
    news office party police press prize republic river road school service society square states station street
    support team times union university valley"""
PLACE_WORDS = "cape east fort lake mount new north port saint san santa são south st united west город совет"
